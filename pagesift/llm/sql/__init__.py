"""Reference DuckDB queries that the tests use to verify the relational corpus jobs."""

from importlib.resources import files

CROSS_ENTROPY_SCORES = (files(__name__) / "cross_entropy_scores.sql").read_text()
EXACT_TOP_PRODUCTS = (files(__name__) / "exact_top_products.sql").read_text()
