import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import made_up
from tickwright.sources.scratch import stage

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def write_labels(data_dir, toxic_by_id):
    toxic = pa.array(toxic_by_id.values(), pa.int32())
    table = pa.table({"doc_id": pa.array(toxic_by_id, pa.int64()), "toxic": toxic})
    pq.write_table(table, data_dir / "labels.parquet")


def test_each_stage_affects_only_its_target_documents(spark, odd_texts, tmp_path):
    rng = random.Random(17)
    clean = {doc_id: made_up.random_text(rng, 80) for doc_id in range(5000, 5300)}
    # These two synthetic words are placeholders for insults.
    toxic = {
        n: f"{made_up.random_text(rng, 60)} grumblot snarkwit"
        for n in range(6000, 6040)
    }
    prefix = made_up.random_text(rng, 90) + "!"
    duplicates = {
        7000: made_up.apply_random_edits(rng, clean[5000], 1),
        7001: prefix + clean[5001],
    }
    texts = odd_texts | clean | toxic | duplicates
    write_labels(
        tmp_path, {doc_id: int(doc_id in toxic) for doc_id in [*clean, *toxic][::2]}
    )
    sources = [["hot", "hot", "hot", "small", None][doc_id % 5] for doc_id in texts]
    docs = made_up.create_documents_df(spark, texts, source=sources)

    columns, stage_outputs = docs.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(
            transform(spark, docs.union(docs.filter("doc_id = 5003")), str(tmp_path))
        )
        stage_outputs.append(made_up.index_by_doc_id(docs))
    non_toxic, deduplicated, trimmed, rebalanced, encoded = stage_outputs

    assert texts.keys() - non_toxic.keys() == toxic.keys()
    assert non_toxic.keys() - deduplicated.keys() - odd_texts.keys() == {7000}
    assert (trimmed[7001]["text"], trimmed[7001]["n_chars"]) == (prefix, len(prefix))
    assert all(trimmed[doc_id]["text"] == text for doc_id, text in clean.items())
    dropped_sources = [
        trimmed[doc_id]["source"] for doc_id in clean.keys() - rebalanced.keys()
    ]
    assert dropped_sources.count("hot") > 0.8 * len(dropped_sources) > 0
    assert encoded.keys() == rebalanced.keys()
    assert all(
        encoded[n]["round_trips"] and encoded[n]["n_tokens"]
        for n in clean.keys() & rebalanced
    )


def get_rebalanced_counts(spark, data_dir, sizes):
    """Return per-source counts after rebalancing, given `sizes` equal-length documents per source."""
    sources = list(Counter(sizes).elements())
    docs = made_up.create_documents_df(
        spark, dict.fromkeys(range(len(sources)), "a b c"), source=sources
    )
    rebalanced = made_up.index_by_doc_id(
        corpus_pipeline.level_sources(spark, docs, str(data_dir))
    )
    return dict(Counter(row["source"] for row in rebalanced.values()))


@pytest.mark.parametrize("sizes", [{"only": 50}, {"one": 50, "two": 43, None: 61}])
def test_balanced_sources_keep_every_document(spark, tmp_path, sizes):
    assert get_rebalanced_counts(spark, tmp_path, sizes) == sizes


def test_skewed_sources_are_downsampled_to_target_entropy(spark, tmp_path):
    counts = get_rebalanced_counts(
        spark, tmp_path, {"hot": 3000, "middling": 600, "small": 400}
    )
    shares = [count / sum(counts.values()) for count in counts.values()]
    entropy = -sum(share * math.log(share) for share in shares) / math.log(3)
    assert entropy == pytest.approx(0.95, abs=1e-3) and counts["small"] == 400


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
