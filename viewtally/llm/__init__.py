"""Operators that prepare a text corpus for training language models. See ``README.md`` in this folder for a list."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
