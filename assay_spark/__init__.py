"""Method-validation analytics on Spark.

Replicate measurements of compounds spiked at known levels -- from LIMS
exports or from workbooks decoded into cells -- are summarised per study,
compound and level (mean, SD, %RSD, recovery, expanded uncertainty),
checked against per-compound or global acceptance limits, and written as
PASS/FAIL reports.  Every step is a DataFrame transformation.
"""
