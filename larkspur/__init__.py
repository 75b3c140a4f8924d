"""larkspur: customer-relationship analytics on Apache Spark.

The library keeps a CRM data set (contacts, their interaction log, sales leads,
customers and their orders) as Parquet tables and offers three kinds of work on
it, all expressed with Spark DataFrame operators so they scale out:

* table maintenance: upserts, keyed inserts, stage moves, lead promotion, id
  assignment and audit stamps (``larkspur.operators.maintenance``);
* integrity validation: not-null, key, reference, allow-list and range rules
  (``larkspur.operators.integrity``);
* reports on engagement, the pipeline and revenue with exact decimal money
  (``larkspur.plans``), plus streaming variants (``larkspur.streaming``).
"""

__version__ = "0.1.0"
