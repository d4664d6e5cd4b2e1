"""Training-data operators over a corpus of documents: deduplication, filtering, packing, sharding."""
