"""Administrative jobs that run on exports of a school app's document store.

A job that modifies documents commits a full new snapshot to a store's `documents` table,
together with its reports. The source export is never modified.
"""
