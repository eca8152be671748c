"""linkloom: wiki link analysis and search-document preparation on Spark.

The package reads raw wiki exports (an XML page dump, a link export, a
redirect SQL dump, namespace site info, hourly page-view files and a
revision feed) and turns them into a cleaned link graph, iterative link
ranks, plain-text descriptions, popularity features and search documents.
Every job is a DataFrame plan; nothing is materialised on the driver.
"""

__version__ = "0.1.0"
