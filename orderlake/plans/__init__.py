"""Composed layers and the runnable jobs of the application, one function per job."""
