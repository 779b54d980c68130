"""Token encoding and decoding, token file storage, and sharding of training data."""
