"""Structured Streaming jobs over arriving extract rows.

Every job keeps its progress (and any aggregation state) in a checkpoint
folder, so a stopped job resumes where it left off: file sinks commit each
micro-batch once through their metadata log, and table-rewriting sinks
replace exactly the rows a replayed batch would replace.
"""
