"""The jobs, as DataFrame -> DataFrame functions grouped by collector.

``live`` and ``monitoring`` cover live video, ``quality`` the health of the
live archive, ``profiles`` searches, profiles and posts, ``channels`` broadcast
channels, ``listings`` rental listings, ``archive`` compaction, old CSV files
and media, and ``requests`` work-list rows and newest documents.
"""
