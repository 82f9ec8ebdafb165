"""edgewatch: web-server and host-security log analytics on Apache Spark.

Raw access, intrusion-ban (fail2ban) and host-firewall (UFW) log lines go in;
typed request, threat, ban and packet tables, dashboard aggregates, attacker
rankings, geographic roll-ups, API quota decisions and exports come out.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans it and executors run it; only small final
results ever reach the Spark driver.
"""

__version__ = "0.1.0"
