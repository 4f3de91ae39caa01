SELECT
    (SELECT coalesce(sum(total_sismos), 0)::BIGINT FROM freg) AS total_filtrado,
    (SELECT count(*) FROM fsig) AS mag5_filtrado,
    (SELECT count(*) FROM fsig WHERE magnitud >= 7) AS mag7_filtrado,
    (SELECT coalesce(max(magnitud), 0.0) FROM fsig) AS mag_max_filtrado,
    (SELECT count(DISTINCT estado) FROM fsig) AS estados_activos
