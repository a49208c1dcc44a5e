"""Reports and jobs over the sales star and the film-rental tables.

Every public report takes ``(spark, source, **parameters)`` where ``source`` is the folder
holding the tables (or a mapping of table name to DataFrame), and returns a lazy DataFrame.
"""
