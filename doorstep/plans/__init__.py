"""Ready-made queries, each a function of a session and a folder of raw Parquet exports.

They start from the raw data every time and keep whatever they store in the shared scratch folder,
which makes them the quickest way to ask one question or rehearse one job. Where SQL can state a
query's result, a `.sql` file of the same name lies beside it, and the tests compare the two.
"""
