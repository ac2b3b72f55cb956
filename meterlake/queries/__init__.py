"""Every job and analysis as a function of a session and a dataset folder (see `sources.datasets`).

The dataset is only read. A job that writes gets a new warehouse in the shared checkpoint folder, which
builds on the dataset's tables, and returns its result from there.

Constants ending in _SQL state the same result independently, for DuckDB with its time zone set to UTC.
The tests compare the two.
"""
