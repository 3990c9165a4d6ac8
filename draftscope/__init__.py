"""draftscope: Spark jobs for team-game match records.

The package ingests and validates raw web-API match payloads, keeps a
current table of landed matches, ranks heroes and items, finds hero roles
by clustering player statistics, and trains models that predict the
winner from line-ups or items.  Every job is a DataFrame plan; nothing is
collected to the driver except bounded catalogues and model parameters.

Layout:

* ``schemas``    wire and normalised record layouts, required fields
* ``sources``    table, JSON and payload readers, validation and decoding
* ``sinks``      JSON encoders and table / file writers
* ``functions``  column expressions (side, outcome, percentages, vectors)
* ``operators``  DataFrame operators (player rows, teams, catalogues,
                 de-duplication, splits, clustering, classifiers)
* ``plans``      end-to-end queries over a folder of tables
* ``streaming``  Structured Streaming versions of the ingest and upsert jobs
"""

__version__ = "0.1.0"
