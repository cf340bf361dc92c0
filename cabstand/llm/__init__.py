"""Text preprocessing for language model training: filter, deduplicate, score, tokenize, pack and shard a corpus."""
