-- Communities tied at the highest stored priority.
SELECT name, priority FROM communities WHERE priority = (SELECT max(priority) FROM communities)
