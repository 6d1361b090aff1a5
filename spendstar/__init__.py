"""Ad-spend star schema on Spark: raw JSON cost records from several ad platforms are
normalised to one typed schema and built into campaign, platform and calendar dimensions
around a daily spend fact, with the data-quality checks that guard them."""

__version__ = "0.1.0"
