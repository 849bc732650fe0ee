"""Document scoring with an n-gram language model stored in sharded Elias-Fano tries."""
