"""panelwright: panel time-series preparation and backtesting on Apache Spark.

Many entities, each with yearly indicators, arrive as paged JSON responses,
bulk records or a partner's wide file.  The library cleans and aligns them,
fills gaps, derives lag and difference features, backtests one regression
forest per entity, and produces the report tables -- every step a Spark
DataFrame job over all entities at once.

Subpackages
-----------
sources     table readers with declared schemas, CSV in/out, the paged source
functions   column expressions: code normalisation, text parsing, formatting
operators   DataFrame -> DataFrame building blocks (dedup, align, fill, ...)
plans       the end-to-end jobs, one function per job taking (spark, data_dir)
streaming   Structured Streaming versions of the landing-side jobs
"""

__version__ = "0.1.0"
