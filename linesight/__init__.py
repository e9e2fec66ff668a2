"""Production-line quality analytics on Spark.

Profiles, cleans and featurises wide, sparse sensor tables; splits and
rebalances rare-defect labels; trains, tunes and explains tree ensembles;
scores tables and streams; and turns scores into alarm, cost and quality
reports.  Everything is expressed with DataFrames and ``pyspark.ml`` so that
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
