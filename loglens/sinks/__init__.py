"""Batch writers: text, partitioned folders, databases and message topics."""

__all__ = [
    
    
]
