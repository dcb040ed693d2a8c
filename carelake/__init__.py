"""carelake: a Spark warehouse for patient, claim and encounter analytics.

Raw EHR, payer and hospital extracts are deduplicated (first arrival wins),
enriched into a star schema (dim_patients, fact_claims, fact_encounters),
summarized per month (kpi_monthly_summary) and turned into KPIs, breakdowns,
report datasets, data-quality checks and SQL views, as composable DataFrame
functions.  `carelake.queries` exposes every job over a folder of extracts.
"""

__version__ = "0.1.0"
