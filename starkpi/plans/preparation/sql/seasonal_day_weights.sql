SELECT fecha,
       ([0.70, 0.70, 0.80, 0.85, 0.88, 0.90, 0.80, 0.82, 0.88, 1.05, 1.25, 1.40][month(fecha)]
           * if(year(fecha) = 2024, 1.15, 1.00) * (isodow(fecha) <= 5)::INT)::DOUBLE AS factor,
       factor / nullif(sum(factor) OVER (), 0) AS peso
FROM dim_calendario
