"""hyperspread: label spreading on hypergraphs held as Spark tables.

A hypergraph is an incidence table ``(nodeId, edgeId)`` with one row per
membership (repeats weigh as multiplicity). Scores on nodes are spread by two
averaging stages per layer: each hyperedge takes the mean of its members, then
each node takes the mean of its hyperedges. Everything is expressed with the
DataFrame API so Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"
