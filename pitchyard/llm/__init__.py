"""Preparing text corpora for training language models.

Each module holds one operator: language identification, quality scoring, duplicate and
repeated-passage removal, benchmark decontamination, URL filters, tokenised output, sequence
packing and vector search. Operators take and return DataFrames and read only the columns named
in their arguments, so other columns may have any names. Steps written in Python import this
package on the executors; ship it with ``spark.submit.pyFiles`` where it isn't installed there.
"""
