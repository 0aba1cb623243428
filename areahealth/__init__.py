"""Small-area health indicators and composite indices on Spark.

Registry events (deaths, births, admissions), facility snapshots and
population tables become area-year rates, empirical-Bayes smoothed and
combined into PCA-weighted sub-indices, a composite score, quintiles and
typologies, all as DataFrame operators.
"""
