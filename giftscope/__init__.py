"""giftscope: marketing attribution and email-list health reports on Spark.

Every report is a lazy DataFrame plan built from the warehouse tables of a
fundraising organisation: form submissions with their tracking codes, gifts,
gift-code links, codes, the code dictionary, email messages, email sends and
email-list subscriptions.  Reports take the folder holding the tables (one
Parquet dataset per table) and return a DataFrame; the pure transformations
they are built from take and return DataFrames and can be reused on any
source.
"""

__version__ = "0.1.0"
