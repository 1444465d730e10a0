"""starmart: a Spark-native star-schema warehouse and game-data toolkit.

The package turns operational tables of a fitness shop with a social feed into a
star schema of six shared dimensions and ten fact tables, and turns the score,
account, room and motion data of a site with webcam exercise games into stored
scores, leaderboards and match results. Every job is a DataFrame-in,
DataFrame-out function; batch and Structured Streaming forms share the same code.

Subpackages:

- ``sources``: checked reads of source tables (Parquet or JDBC), SQL over named
  tables and all-or-nothing appends.
- ``functions``: column expressions shared by the jobs (UTC date parts, the
  ``'others'`` fill, hashed surrogate keys, score parsing, landmark geometry).
- ``operators``: the staging jobs, rejects, dimensions, facts, integrity checks,
  scores, accounts, rooms, motion scoring and warehouse reports.
- ``plans``: the star-schema declaration, the batch store and the multi-step
  loads and game pipelines built from the operators.
- ``streaming``: the Structured Streaming twins of the batch jobs.
"""

__version__ = "0.1.0"
