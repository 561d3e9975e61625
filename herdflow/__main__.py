from herdflow.cli import main

main()
