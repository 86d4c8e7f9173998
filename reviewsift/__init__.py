"""reviewsift: clean and summarise venue reviews with Spark.

The library checks JSON Lines review feeds against a declared record
contract, masks words from an unwanted-word list, keeps the newest version of
each review across runs, routes reviews by profanity and age, and summarises
them per venue.  Every step is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst can prune, push down and fuse them.
"""

from reviewsift.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
