"""Building blocks that keep work balanced across the cluster when keys are skewed."""
