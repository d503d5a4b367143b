"""DataFrame-to-DataFrame operators: scans, histories, point-in-time joins and movements."""
