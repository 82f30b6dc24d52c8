-- The calls whose input is a JSON object, with the symbol that it names, if any.
WITH documents AS MATERIALIZED (
    SELECT *, if(json_valid(tool_input), tool_input, NULL) AS input FROM tool_calls
)
SELECT *, if(json_type(input -> 'symbol') = 'VARCHAR', upper(input ->> 'symbol'), NULL) AS symbol
FROM documents
WHERE json_type(input) = 'OBJECT'
