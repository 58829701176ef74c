"""ledgerflow: electronic-invoice analytics on Apache Spark.

The package turns exported invoice workbooks into a contract-checked,
month-partitioned landing folder, a pseudonymised bronze table, deduplicated
and classified silver documents, and a small star schema with reports on
customers, payroll and monthly income and expenses.  Every operator is a
plain ``DataFrame -> DataFrame`` function, so the whole pipeline runs as
ordinary Spark jobs and scales with the cluster.
"""

__version__ = "0.1.0"
