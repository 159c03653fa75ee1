"""adgrain: Spark batch and streaming jobs for advertising-exchange data.

Two pipelines are built from small DataFrame operators:

* the domain/category dimension refresh (split category lists, enrich them
  from the category lookup, keep surrogate ids stable, upsert the snapshot);
* the daily domain performance fact (roll up the CPR and bid facts for known
  domains, join them, derive nine ratios, drop inactive rows, write by day).

Everything runs as Spark DataFrame plans built from built-in functions.
"""

__version__ = "0.1.0"
