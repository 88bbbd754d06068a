"""Document sources and sinks: decoding uploaded files into grids and writing tables back out.

Files arrive as rows of a ``doc_files`` table (id, path, binary content).  Each
file is decoded inside a Spark task by a small standard-library helper, so the
work spreads over the cluster file by file.
"""
