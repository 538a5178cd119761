"""placetrends: where social posts come from and what people talk about there.

A library of DataFrame-to-DataFrame transformations for Apache Spark. It flattens
a captured JSON post feed, resolves free-text profile locations to places and
counties with a gazetteer and crowd votes, queues unresolved locations for
review, and counts users, keywords and dictionary phrases by county, date and
hour, down to map-ready colour classes.

Packages:

* ``sources``   - table readers, the feed ingest job and file sinks
* ``functions`` - column expressions (missing text, time, tokens, colours, geometry)
* ``operators`` - the relational operators, one module per domain
* ``plans``     - whole jobs that read tables from a folder and compose operators
* ``streaming`` - Structured Streaming forms of the ingest and counting jobs
"""

__version__ = "0.1.0"
