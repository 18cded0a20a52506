"""starforge: a Spark warehouse for CRM and ERP sales extracts.

Raw text extracts are landed as-is (bronze), cleansed and typed (silver), and
published as a star schema of two dimensions and one fact (gold), with
data-quality checks and sales reports on top. Every step is a DataFrame
expression, so Catalyst plans the work and the same code runs on a laptop or a
cluster.
"""

__version__ = "0.1.0"
