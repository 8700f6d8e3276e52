"""Order-risk analytics for an online marketplace, built on Spark DataFrames and MLlib.

The package joins orders, lines, reviews, buyers, sellers, products and zip
coordinates into one order fact table; derives calendar, distance, pricing,
route and point-in-time seller features; learns preprocessing on past orders;
trains, calibrates and explains bad-review classifiers; segments orders; and
turns scores into risk tiers, support actions and staffing estimates.

Layout:
    sources    - declared schemas, table loading, uploads, model manifest
    functions  - column expressions (calendar, distance, pricing, tiers, text)
    operators  - DataFrame -> DataFrame building blocks (joins, aggregates,
                 windows, fitted preprocessing, models, metrics, decisions)
    plans      - end-to-end jobs that read a table folder and return a result
    streaming  - Structured Streaming versions of the scoring and review jobs
"""

__all__ = ["session"]
