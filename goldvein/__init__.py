"""goldvein: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleaned into a silver
layer, and modelled as a gold star schema (customers, products, sales).  On top
of the star schema sit analyses, two entity reports, column profiling and
data-quality checks.  Everything is expressed with DataFrame operations so that
Catalyst plans it and Tungsten runs it; no table rows pass through Python.
"""

__version__ = "0.1.0"
