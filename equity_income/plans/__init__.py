"""Runnable jobs that compose the operators over folders of tables."""
