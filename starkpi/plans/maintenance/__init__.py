"""Incremental table maintenance: apply changes to stored tables instead of running a full reload."""
