"""shopwindow: sales and film-rental analytics written as Spark DataFrame jobs.

Modules:
    session     -- a SparkSession configured for exact, zone-stable results
    sources     -- declared table schemas, table readers and a versioned table store
    functions   -- column expressions: exact rounding, display formatting, calendars, text
    operators   -- reusable DataFrame operators (change feeds, ranking, numbering, frames,
                   data-quality rules, set-based table changes)
    plans       -- the reports and jobs built from the operators
    streaming   -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
