"""Blog operators for posts, tags, comments, views, the feed and search.

A post is live if ``is_deleted`` is false, even if it is a draft. Posts with a null flag are excluded.
"""
