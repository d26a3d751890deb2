SELECT * FROM centroids
