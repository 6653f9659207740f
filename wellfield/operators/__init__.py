"""DataFrame operators independent of the data model: joins, graphs, numbering and sampling."""
