"""capstan: Spark jobs over captured web and social-media responses.

The package turns archives of raw JSON and HTML responses (live-video maps and
pages, profile searches and timelines, broadcast channels, rental listings) into
typed tables, summaries and work lists.  Every job is a DataFrame -> DataFrame
function; nothing here fetches from the network.

Layout:

* ``sources``   -- readers and writers for the capture tables, file archives,
                   old CSV exports and media files.
* ``functions`` -- column expressions shared by the jobs (JSON, loose page
                   pairs, numbers, times, URLs) and the small HTML helpers.
* ``operators`` -- the jobs themselves, grouped by collector.
* ``plans``     -- whole runs that read the tables from a folder and wire the
                   operators together.
* ``streaming`` -- Structured Streaming versions of the ingest and monitoring
                   jobs.
"""

__all__ = ["session"]
