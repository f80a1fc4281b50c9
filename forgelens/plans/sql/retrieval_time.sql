-- Latest retrieval over all trackers.
SELECT max(retrieved_on) AS retrieval_time FROM trackers
