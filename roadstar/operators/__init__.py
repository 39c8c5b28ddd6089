"""Domain-free DataFrame operators: keys, temporal joins, reshaping, ranking,
graphs, sketches and sampling."""
