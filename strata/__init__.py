"""strata: a layered retail lakehouse on Spark.

Raw customer and order export files land in Bronze with lineage, are cleaned
into Silver and summarised into Gold metrics. Around that core sit
data-quality reports, schema contracts, incremental and streaming loads,
history (type-2 versions, snapshots, change capture) and privacy jobs
(erasure, subject export, consent, masking, retention, access audit).

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
