"""Jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is the folder holding the sales sheets and parameter tables as
``<name>.parquet``.  Jobs that write tables put them under the session's
shared output folder (see ``clvspark.session.output_root``).
"""
