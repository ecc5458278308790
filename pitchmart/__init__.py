"""pitchmart: a Spark warehouse and pitch-level data mart for baseball scoring records.

Landing batches of the scoring app (accounts, games, plate appearances and
pitches) are loaded into raw tables, modelled into dimensions, an insert-only
fact and a denormalised mart, checked, and analysed.  See the README for the
layout of the package.
"""

__version__ = "0.1.0"
