"""reelbook: Spark jobs for a slot-game operator's daily loads and analyses and for
rebuilding top-of-book quotes from level-3 order-book feeds.

Everything is plain ``DataFrame -> DataFrame`` functions over Spark SQL; see the
README for the job list.
"""

__all__ = ["session"]
