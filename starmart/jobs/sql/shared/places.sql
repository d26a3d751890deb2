SELECT * FROM centroids WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
