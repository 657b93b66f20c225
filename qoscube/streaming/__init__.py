"""Structured Streaming versions of the jobs.

Each micro-batch stores a partial result of its own rows, and reading combines
them (:mod:`runner`). So a stream gives the same rows for any order and any number
of batches, and can stop at any point and go on from its checkpoint without losing
or doubling anything.
"""
