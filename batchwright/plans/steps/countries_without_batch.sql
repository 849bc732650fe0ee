SELECT country FROM known_countries EXCEPT SELECT country FROM latest
