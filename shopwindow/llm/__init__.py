"""Operators that prepare text for training language models, and the queries that run them.

Each module holds one operator with a general interface (DataFrames in, DataFrames out);
``queries`` applies them to whole tables with production settings.  Nothing else in the
library imports this package.
"""
