"""Link-graph analytics on Spark.

Reads wiki link tables (pages, redirects, link targets, links, revisions and
link-change messages) and answers questions about the link graph: which pages
link to each other, where redirects lead, which pages are orphaned or most
linked, how the graph changes as link updates arrive.  Every operator is a lazy
function from DataFrames to DataFrames; :mod:`linkgraph.jobs` binds them to
tables under an input root.
"""

__all__ = ["jobs"]
