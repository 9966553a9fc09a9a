"""Store maintenance: compaction, retention, backups and storage reports."""
