"""DataFrame-to-DataFrame transformations that never modify the lake.

Most are lazy. Those that iterate or reuse an intermediate result materialize it eagerly in the
cluster's shared directory.
"""
