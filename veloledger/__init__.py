"""veloledger: Spark jobs for bike-share (GBFS) and weather feeds.

Landed HTTP responses become typed, stamped bronze tables (``plans.ingest``),
which feed the status history and availability reports (``plans.history``),
the station directory (``plans.directory``), landing-zone health
(``plans.quality``), weather joins (``plans.weather``), time series and
forecasts (``plans.timeseries``), spatial reports (``plans.spatial``), keyed
upserts (``plans.upserts``) and the streaming jobs (``streaming``).
"""
