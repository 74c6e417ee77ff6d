"""graphmill: turn many contributors' spreadsheet workbooks into one knowledge graph with Spark.

The library derives a tabular catalog from SHACL shape documents, normalises workbook cells into
sparse records, extends the catalog with each contributor's own vocabulary, maps records to RDF
triples and answers entity, link and vocabulary-gap questions over all contributors' graphs.
Every step is a DataFrame transformation, so one job covers any number of workbooks.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
