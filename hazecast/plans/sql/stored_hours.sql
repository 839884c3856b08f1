SELECT city_id, ts,
       if(isnan(COLUMNS(* EXCLUDE (city_id, ts))), NULL,
          COLUMNS(* EXCLUDE (city_id, ts))) AS '\0' FROM hourly_master
