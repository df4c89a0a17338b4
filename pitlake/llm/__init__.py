"""Jobs that prepare text and vectors for model training.

Each module holds one operator: mixing sources, near-duplicate detection,
repeated passages, sharding, personal data, chat logs, quality scoring,
vector search and sequence packing.  Operators take DataFrames; the
``build_*`` functions apply them to the tables of a lake folder.
"""
