"""Runnable plans over a folder of tables.

``reports`` runs one operator; ``jobs`` runs a day's checks, reconciliation, profiling,
dashboard refresh and extract publishing with their outputs written; ``current_state`` loads and
merges current-state tables.
"""
