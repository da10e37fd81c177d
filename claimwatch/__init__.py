"""claimwatch: fraud, waste and abuse checks on health-care claims and HL7 pharmacy orders.

Every operator is a function from DataFrame to DataFrame built from Spark's native
expressions, so the same code serves batch tables and Structured Streaming.

Sub-packages:

* ``functions``  column expressions (amount formatting, patient keys, hashing, HL7 fields)
* ``operators``  DataFrame operators (claims statistics, synonyms, HL7 parsing, duplicate
                 detection, anomaly injection and recall)
* ``sources``    readers and writers (parquet tables, JDBC, message topics, CSV reports)
* ``streaming``  Structured Streaming jobs over the order topic and the claims table
* ``plans``      end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
