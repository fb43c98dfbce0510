"""Operators that turn raw pages, documents, chats and embeddings into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
