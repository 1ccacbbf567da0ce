"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames and reads only the columns it names, so other
columns of the input, whatever they are called, neither disturb it nor reach its result.
Null texts count as empty unless an operator says otherwise. Jobs that write files put them
under the shared folder of ``spark.checkpoint.dir``.
"""
